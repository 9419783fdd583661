-- The fact table once the whole change feed has streamed in.
with
-- include: merged_records
,
-- include: arr_by_level_changes
select * from fact
