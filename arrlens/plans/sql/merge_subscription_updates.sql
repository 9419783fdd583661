-- Records with the change feed applied: latest arrival per id wins, deletes remove the id.
with
-- include: merged_records
select * from source_records
