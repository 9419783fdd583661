-- Distinct updates per UTC received day and change type.
select (timezone('UTC', received_at))::date as received_day, change_type, count(distinct update_id) as updates
from subscription_updates group by 1, 2
