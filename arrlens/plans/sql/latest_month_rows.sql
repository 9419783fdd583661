-- Fact rows of the latest month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from known_fact where date_month = (select max(date_month) from known_fact)
