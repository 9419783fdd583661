-- Retention by cohort of first paying month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, cohorts as (
    select account_id, min(date_month) as cohort_month from known_fact where is_active group by account_id
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by cohort_month)
select c.cohort_month,
       (date_diff('month', c.cohort_month, f.date_month))::integer as months_since,
       s.cohort_size,
       count(*) as active_accounts,
       sum(f.monthly_arr::decimal(18, 4))::double as active_arr
from known_fact f
join cohorts c using (account_id)
join sizes s using (cohort_month)
where f.is_active
group by c.cohort_month, f.date_month, s.cohort_size
