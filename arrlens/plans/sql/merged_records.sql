-- Shared expression: subscription_records with the change feed applied
-- (latest arrival per id wins, deletes remove the id).
winners as (
    select * from (
        select *, row_number() over (partition by subscription_id order by received_at desc, update_id desc) as rn
        from subscription_updates
    ) where rn = 1
),
source_records as (
    select account_id, subscription_id, subscription_quantity, subscription_deal_close_date,
           subscription_product_line, subscription_status, subscription_start_date, subscription_end_date,
           subscription_arr_usd
    from subscription_records r
    where r.subscription_id is null or r.subscription_id not in (select subscription_id from subscription_updates)
    union all
    select account_id, subscription_id, subscription_quantity, subscription_deal_close_date,
           subscription_product_line, subscription_status, subscription_start_date, subscription_end_date,
           subscription_arr_usd
    from winners where change_type <> 'delete'
)
