-- Records breaking an audit rule, once per rule.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select 'assert_valid_subscription_dates' as quarantine_reason, * from typed where start_date > end_date
union all
select 'assert_no_negative_arr', * from typed where arr_usd < 0
