-- Monthly ARR bridge: opening, movements, closing.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month,
    sum(previous_month_arr::decimal(18, 4))::double as opening_arr,
    coalesce(sum(arr_change::decimal(18, 4)) filter (where change_category = 'new'), 0)::double as new_arr,
    coalesce(sum(arr_change::decimal(18, 4)) filter (where change_category = 'upgrade'), 0)::double as expansion_arr,
    coalesce(sum(arr_change::decimal(18, 4)) filter (where change_category = 'reactivation'), 0)::double as reactivation_arr,
    coalesce(sum(arr_change::decimal(18, 4)) filter (where change_category = 'downgrade'), 0)::double as contraction_arr,
    coalesce(sum(arr_change::decimal(18, 4)) filter (where change_category = 'churn'), 0)::double as churned_arr,
    sum(monthly_arr::decimal(18, 4))::double as closing_arr
from known_fact group by date_month
