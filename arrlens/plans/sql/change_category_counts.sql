-- Account-months and ARR moved per label.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
select change_category, count(*) as account_months,
       sum(arr_change::decimal(18, 4))::double as arr_change_total
from known_fact group by change_category
