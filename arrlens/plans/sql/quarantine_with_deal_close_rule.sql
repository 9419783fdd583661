-- The quarantine with the deal-close rule added.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select 'assert_valid_subscription_dates' as quarantine_reason, * from typed where start_date > end_date
union all
select 'assert_no_negative_arr', * from typed where arr_usd < 0
union all
select 'assert_deal_close_before_start', * from typed where deal_close_date > start_date
