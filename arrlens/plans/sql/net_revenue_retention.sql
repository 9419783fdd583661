-- Twelve-month net and gross revenue retention.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, base as (
    select account_id, (date_month + interval 12 month)::date as date_month, monthly_arr::decimal(18, 4) as base_arr
    from known_fact where is_active
),
joined as (
    select b.date_month, b.base_arr, coalesce(f.monthly_arr::decimal(18, 4), 0) as arr_now
    from base b left join known_fact f on f.account_id = b.account_id and f.date_month = b.date_month
    where b.date_month <= (select max(date_month) from known_fact)
)
select date_month, count(*) as base_accounts, sum(base_arr)::double as base_arr,
       sum(arr_now)::double as retained_arr,
       sum(arr_now)::double / sum(base_arr)::double as nrr,
       sum(least(arr_now, base_arr))::double / sum(base_arr)::double as grr
from joined group by date_month
