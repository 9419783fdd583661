-- Paid subscriptions that ended 30 days before with nothing later known by then.
with changes as (select distinct * from subscription_updates),
versions as (
    select * exclude (update_id, changed_at, change_type, received_at), change_type, received_at as valid_from,
           lead(received_at) over (partition by subscription_id order by received_at, update_id) as valid_to
    from changes
    union all by name
    select r.*, 'stored' as change_type, null::timestamptz as valid_from, first_change as valid_to
    from (select distinct * from subscription_records) r
    left join (select subscription_id, min(received_at) as first_change from changes group by all) using (subscription_id)
),
paid as (
    select account_id::integer as account_id, subscription_product_line as product_line, subscription_end_date as end_date,
           subscription_arr_usd::decimal(18, 4) as arr, valid_from, valid_to
    from versions
    where change_type <> 'delete' and account_id is not null and subscription_product_line is not null
          and subscription_start_date <= subscription_end_date and subscription_arr_usd >= 0.001
),
due as (
    select distinct account_id, product_line, end_date, (end_date + 31)::timestamp::timestamptz as due_at
    from paid
    where due_at > (select min(received_at) from changes) and due_at <= (select max(received_at) from changes)
)
select d.account_id, d.product_line, d.end_date, d.due_at, (sum(arr) filter (where p.end_date = d.end_date))::double as lapsed_arr
from due d join paid p using (account_id, product_line)
where (valid_from is null or valid_from < due_at) and (valid_to is null or valid_to >= due_at)
group by all
having max(p.end_date) = d.end_date
