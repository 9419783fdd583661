-- Staged statuses outside active and expired.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select status as value_field, count(*) as n_records from staged
where status is not null and status not in ('active', 'expired')
group by status
