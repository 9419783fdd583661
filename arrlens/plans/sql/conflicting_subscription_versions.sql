-- Subscription ids delivered with differing contents.
select subscription_id, count(*) as n_rows,
       count(distinct (account_id, subscription_quantity, subscription_deal_close_date,
                       subscription_product_line, subscription_status, subscription_start_date,
                       subscription_end_date, subscription_arr_usd)) as n_versions
from subscription_records where subscription_id is not null
group by subscription_id
having n_versions > 1
