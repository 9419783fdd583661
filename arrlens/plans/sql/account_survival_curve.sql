-- The share of accounts still paying after each number of months.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, paid as (select distinct account_id, date_month from known_fact where is_active and date_month <= date '2026-06-01'),
firsts as (select account_id, min(date_month) as first_month from paid group by account_id),
asked as (
    select account_id, k, (first_month + to_months(k::integer))::date as date_month
    from firsts, unnest(range(0, 1 + date_diff('month', first_month, date '2026-06-01'))) as months(k)
),
answered as (
    select account_id, k, paid.account_id is not null as pays
    from asked left join paid using (account_id, date_month)
),
until_lost as (
    select *, coalesce(bool_and(pays) over (partition by account_id order by k rows between unbounded preceding and 1 preceding), true) as before
    from answered
),
counted as (
    select k::integer as months_since_start, count(*) as at_risk, count(*) filter (where not pays) as lost
    from until_lost where k > 0 and before group by k
)
, curve as (
    select c.months_since_start, any_value(c.at_risk) as at_risk, any_value(c.lost) as lost, product(1 - e.lost / e.at_risk) as survival,
           sum(e.lost / nullif(e.at_risk * (e.at_risk - e.lost), 0)) as spread
    from counted c join counted e on e.months_since_start <= c.months_since_start
    group by c.months_since_start
)
select months_since_start, at_risk, lost, survival, case when survival > 0 then survival * sqrt(spread) end as standard_error
from curve
