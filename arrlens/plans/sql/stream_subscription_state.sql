-- Current version of every subscription the feed names; deleted ids absent.
select subscription_id, update_id, received_at::timestamp as received_at, change_type, account_id,
       subscription_quantity, subscription_deal_close_date, subscription_product_line, subscription_status,
       subscription_start_date, subscription_end_date, subscription_arr_usd
from (
    select *, row_number() over (partition by subscription_id order by received_at desc, update_id desc) as rn
    from subscription_updates
) where rn = 1 and change_type <> 'delete'
