-- Shared expressions over source_records.  Months are numbers (12 * year +
-- month - 1).  A period raises its account's level in the month of its start
-- and lowers it after the last month whose final day it covers; levels hold
-- until the next change.  :extra_months is 1 to keep the latest end date's month.
typed as (
    select account_id::integer as account_id, subscription_id, subscription_quantity,
           subscription_deal_close_date as deal_close_date, subscription_start_date as start_date,
           subscription_end_date as end_date, subscription_product_line as product_line,
           subscription_status as status, subscription_arr_usd as arr_usd
    from source_records
),
staged as (
    select * replace (if(0 < arr_usd and arr_usd < 0.001, 0.0, arr_usd) as arr_usd)
    from typed
    where start_date <= end_date and arr_usd >= 0
),
numbered as (
    select *, 12 * year(start_date) + month(start_date) - 1 as opens,
           least(12 * year(end_date + 1) + month(end_date + 1) - 1,
                 max(12 * year(end_date) + month(end_date) - 1) over () + :extra_months) as closes
    from staged
),
bounds as (
    select make_date(min(opens) // 12, min(opens) % 12 + 1, 1) as spine_start,
           date_trunc('month', max(end_date))::date as spine_end
    from numbered
),
spine as (
    select make_date(n // 12, n % 12 + 1, 1) as date_month
    from (select min(opens) as low, 12 * year(max(end_date)) + month(max(end_date)) - 1 + :extra_months as high from numbered),
         unnest(range(low, high)) as months(n)
),
subscription_months as (
    select account_id, subscription_id, product_line, arr_usd, make_date(n // 12, n % 12 + 1, 1) as date_month
    from numbered, unnest(range(opens, closes)) as months(n)
),
steps as (
    select account_id, n, sum(arr) as rise, sum(periods) as periods
    from (
        select account_id, opens as n, arr_usd::decimal(18, 4) as arr, 1 as periods from numbered where opens < closes
        union all
        select account_id, closes, -arr_usd::decimal(18, 4), -1 from numbered where opens < closes
    )
    group by all
),
levels as (
    select account_id, n as since, lead(n) over account as until, min(n) over (partition by account_id) as born,
           sum(rise) over account as arr, sum(periods) over account as live,
           max(n) over (partition by account_id) - 1 as ends
    from steps
    window account as (partition by account_id order by n)
),
series as (
    select account_id, make_date(n // 12, n % 12 + 1, 1) as date_month, arr as monthly_arr, live,
           make_date(born // 12, born % 12 + 1, 1) as first_active_month,
           make_date(ends // 12, ends % 12 + 1, 1) as last_active_month,
           case when n = since then coalesce(before, 0) else arr end as prev_arr
    from (select *, lag(arr) over (partition by account_id order by since) as before from levels),
         unnest(range(since, until)) as months(n)
),
fact as (
    select account_id, date_month, monthly_arr::double as monthly_arr, prev_arr::double as previous_month_arr,
           (monthly_arr - prev_arr)::double as arr_change, monthly_arr <> 0 as is_active,
           case sign(monthly_arr - prev_arr)
               when 0 then 'no_change'
               when 1 then case when prev_arr <> 0 then 'upgrade' when date_month = first_active_month then 'new' else 'reactivation' end
               else if(monthly_arr = 0, 'churn', 'downgrade')
           end as change_category
    from series
),
known_fact as (select * from fact where account_id is not null)
