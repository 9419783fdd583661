-- The latest month's row with the lowest account id.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from known_fact where date_month = (select max(date_month) from known_fact)
order by account_id limit 1
