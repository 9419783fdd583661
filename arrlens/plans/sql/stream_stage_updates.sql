-- Upserts of the feed staged as raw records are staged.
select distinct update_id, received_at::timestamp as received_at, change_type, account_id::integer as account_id,
       subscription_id, subscription_quantity, subscription_deal_close_date as deal_close_date,
       subscription_start_date as start_date, subscription_end_date as end_date,
       subscription_product_line as product_line, subscription_status as status,
       case when subscription_arr_usd > 0 and subscription_arr_usd < 0.001 then 0.0 else subscription_arr_usd end as arr_usd
from subscription_updates
where change_type <> 'delete'
  and subscription_start_date <= subscription_end_date and subscription_arr_usd >= 0
