-- Quarantined records per rule, largest first.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, q as (
    select 'assert_valid_subscription_dates' as quarantine_reason from typed where start_date > end_date
    union all
    select 'assert_no_negative_arr' from typed where arr_usd < 0
)
select quarantine_reason, count(*) as records from q group by quarantine_reason
order by records desc, quarantine_reason
