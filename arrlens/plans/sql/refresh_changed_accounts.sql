-- The fact table over the records with the change feed applied.
with
-- include: merged_records
,
-- include: arr_by_level_changes
select * from fact
