-- Staged rows lacking each required column.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select 'account_id' as column_name, count(*) filter (where account_id is null) as null_rows from staged
union all select 'subscription_id', count(*) filter (where subscription_id is null) from staged
union all select 'subscription_quantity', count(*) filter (where subscription_quantity is null) from staged
union all select 'start_date', count(*) filter (where start_date is null) from staged
union all select 'end_date', count(*) filter (where end_date is null) from staged
union all select 'product_line', count(*) filter (where product_line is null) from staged
union all select 'status', count(*) filter (where status is null) from staged
union all select 'arr_usd', count(*) filter (where arr_usd is null) from staged
