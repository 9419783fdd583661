-- Every month from the first to the last fact month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select cast(m as date) as date_month
from (select min(date_month) as lo, max(date_month) as hi from known_fact) b,
     unnest(range(b.lo::timestamp, (b.hi + interval 1 month)::timestamp, interval 1 month)) as t(m)
where b.lo is not null
