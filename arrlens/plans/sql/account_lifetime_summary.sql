-- One line per account summarising its revenue history.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, min(date_month) as first_month, max(date_month) as last_month, count(*) as months,
       count(*) filter (where is_active) as active_months, max(monthly_arr) as peak_arr,
       arg_max(monthly_arr, date_month) as last_arr,
       count(*) filter (where change_category = 'churn') as churns,
       count(*) filter (where change_category = 'reactivation') as reactivations,
       count(*) filter (where change_category = 'upgrade') as upgrades,
       count(*) filter (where change_category = 'downgrade') as downgrades
from known_fact group by account_id
