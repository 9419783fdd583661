-- What the books held of a subscription when each change to it happened.
with changes as (select distinct * from subscription_updates),
versions as (
    select subscription_id, update_id, change_type, received_at as valid_from,
           lead(received_at) over (partition by subscription_id order by received_at, update_id) as valid_to,
           subscription_start_date, subscription_end_date, subscription_arr_usd
    from changes
    union all
    select subscription_id, null, 'stored', null, first_change, subscription_start_date, subscription_end_date, subscription_arr_usd
    from (select distinct * from subscription_records)
    left join (select subscription_id, min(received_at) as first_change from changes group by all) using (subscription_id)
),
valued as (
    select *, case when change_type <> 'delete' and subscription_start_date <= subscription_end_date and subscription_arr_usd >= 0.001
                   then subscription_arr_usd::decimal(18, 4) else 0 end as arr
    from versions
),
held as (
    select c.update_id, count(v.subscription_id) as held_versions, max(v.update_id) as held_update_id, coalesce(sum(v.arr), 0) as held_arr
    from changes c left join valued v on v.subscription_id = c.subscription_id and v.change_type <> 'delete'
        and (v.valid_from is null or v.valid_from <= c.changed_at) and (v.valid_to is null or v.valid_to > c.changed_at)
    group by c.update_id
)
select c.update_id, c.subscription_id, c.changed_at, c.received_at, held_versions, held_update_id, held_arr::double as held_arr,
       v.arr::double as new_arr, (v.arr - held_arr)::double as arr_gap
from changes c join held using (update_id) join valued v using (update_id)
where c.changed_at is not null
