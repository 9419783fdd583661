-- Raw records delivered more than once.
select account_id, subscription_id, subscription_quantity, subscription_deal_close_date,
       subscription_product_line, subscription_status, subscription_start_date, subscription_end_date,
       subscription_arr_usd, count(*) as copies
from subscription_records
group by all having count(*) > 1
