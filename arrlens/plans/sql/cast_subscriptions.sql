-- Every raw record typed and renamed.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from typed
