-- Distinct upserts failing each audit rule.
with u as (select distinct * from subscription_updates where change_type <> 'delete')
select quarantine_reason, count(*) as records from (
    select 'assert_valid_subscription_dates' as quarantine_reason from u where subscription_start_date > subscription_end_date
    union all
    select 'assert_no_negative_arr' from u where subscription_arr_usd < 0
) group by quarantine_reason
