-- Each update of the feed once.
select distinct update_id, received_at::timestamp as received_at, changed_at::timestamp as changed_at,
       change_type, account_id, subscription_id, subscription_quantity, subscription_deal_close_date,
       subscription_product_line, subscription_status, subscription_start_date, subscription_end_date,
       subscription_arr_usd
from subscription_updates
