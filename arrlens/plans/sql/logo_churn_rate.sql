-- Monthly logo churn rate.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month,
       count(*) filter (where previous_month_arr > 0) as at_risk_accounts,
       count(*) filter (where change_category = 'churn') as churned_accounts,
       case when count(*) filter (where previous_month_arr > 0) = 0 then null
            else (count(*) filter (where change_category = 'churn'))::double
                 / (count(*) filter (where previous_month_arr > 0)) end as churn_rate
from known_fact group by date_month
