-- Total ARR per month with change and percentage growth.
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
),
trend as (
    select c.date_month, coalesce(t.total, 0) as total from cal c left join totals t using (date_month)
),
growth as (
    select date_month, total, coalesce(lag(total) over (order by date_month), 0) as prev from trend
)
select date_month, total::double as total_arr, prev::double as previous_total_arr,
       (total - prev)::double as total_change,
       case when prev = 0 then null else 100.0 * (total - prev)::double / prev::double end as growth_pct
from growth
