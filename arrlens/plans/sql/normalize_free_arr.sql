-- Typed records with the free-subscription marker ARR replaced by 0.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, subscription_id, subscription_quantity, deal_close_date, start_date, end_date,
       product_line, status,
       case when arr_usd > 0 and arr_usd < 0.001 then 0.0 else arr_usd end as arr_usd
from typed
