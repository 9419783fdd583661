-- ARR, live periods and accounts per month and product line.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select date_month, product_line, sum(arr_usd::decimal(18, 4))::double as arr,
       count(*) as periods, count(distinct account_id) as accounts
from subscription_months group by date_month, product_line
