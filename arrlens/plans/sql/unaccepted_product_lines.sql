-- Staged product lines outside Desktop, Verify and Web.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select product_line as value_field, count(*) as n_records from staged
where product_line is not null and product_line not in ('Desktop', 'Verify', 'Web')
group by product_line
