-- Fact rows plus a zero-ARR row for each month without rows, by month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, cal as (
    select cast(m as date) as date_month
    from (select min(date_month) as lo, max(date_month) as hi from known_fact) b,
         unnest(range(b.lo::timestamp, (b.hi + interval 1 month)::timestamp, interval 1 month)) as t(m)
    where b.lo is not null
)
select * from (
    select * from known_fact
    union all
    select null::integer, date_month, 0.0::double, null::double, null::double, null::boolean, null::varchar
    from cal where date_month not in (select date_month from known_fact)
) order by date_month
