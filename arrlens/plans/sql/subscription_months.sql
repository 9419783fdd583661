-- Staged periods expanded to the months they are live at month end.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select account_id, subscription_id, product_line, arr_usd, date_month from subscription_months
