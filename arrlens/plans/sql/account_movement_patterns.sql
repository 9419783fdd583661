-- Each time an account stopped paying: the movement before and the return after.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, observed as (select * from known_fact where date_month <= date '2026-06-01'),
leaves as (
    select account_id, (date_month + interval 1 month)::date as left_month, monthly_arr as lost_arr
    from observed o
    where is_active and date_month < date '2026-06-01' and not exists (
        select 1 from observed n where n.account_id = o.account_id and n.is_active and n.date_month = o.date_month + interval 1 month
    )
),
moved as (
    select l.account_id, l.left_month, arg_max(change_category, date_month) as last_movement, max(date_month) as movement_month
    from leaves l join observed o on o.account_id = l.account_id and o.date_month < l.left_month and change_category <> 'no_change'
    group by all
),
returned as (
    select l.account_id, l.left_month, min(date_month) as returned_month, arg_min(monthly_arr, date_month) as returned_arr
    from leaves l join observed o on o.account_id = l.account_id and o.date_month > l.left_month and is_active
    group by all
)
select account_id, left_month, lost_arr, last_movement, movement_month, returned_month, returned_arr
from leaves left join moved using (account_id, left_month) left join returned using (account_id, left_month)
