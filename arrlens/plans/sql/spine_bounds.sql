-- Month of the earliest staged start and of the latest staged end.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select * from bounds
