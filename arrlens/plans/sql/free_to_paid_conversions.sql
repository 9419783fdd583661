-- Accounts that started free and later paid.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, firsts as (
    select account_id, min(date_month) as first_month,
           min(date_month) filter (where monthly_arr > 0) as first_paid_month
    from known_fact group by account_id
)
select f.account_id, f.first_month, f.first_paid_month, p.monthly_arr as first_paid_arr,
       p.change_category as first_paid_label
from firsts f
join known_fact a on a.account_id = f.account_id and a.date_month = f.first_month
join known_fact p on p.account_id = f.account_id and p.date_month = f.first_paid_month
where a.monthly_arr = 0
