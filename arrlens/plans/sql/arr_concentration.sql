-- Paying accounts of June 2026 by size, with running shares.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, row_number() over sizes as arr_rank, monthly_arr,
       (sum(monthly_arr::decimal(18, 4)) over sizes)::double as cumulative_arr,
       cumulative_arr / (sum(monthly_arr::decimal(18, 4)) over ())::double as cumulative_arr_share,
       arr_rank / count(*) over () as cumulative_account_share
from known_fact where is_active and date_month = date '2026-06-01'
window sizes as (order by monthly_arr desc, account_id rows unbounded preceding)
