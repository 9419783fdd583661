-- Total ARR per calendar month, 0 where a month has no rows.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, cal as (
    select cast(m as date) as date_month
    from (select min(date_month) as lo, max(date_month) as hi from known_fact) b,
         unnest(range(b.lo::timestamp, (b.hi + interval 1 month)::timestamp, interval 1 month)) as t(m)
    where b.lo is not null
),
totals as (
    select date_month, sum(monthly_arr::decimal(18, 4)) as total from known_fact group by date_month
)
select c.date_month, coalesce(t.total, 0)::double as monthly_arr
from cal c left join totals t using (date_month)
order by c.date_month
