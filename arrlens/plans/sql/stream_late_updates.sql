-- Updates arriving more than a day after the change they describe.
select distinct update_id, subscription_id, changed_at::timestamp as changed_at, received_at::timestamp as received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 as delay_hours
from subscription_updates
where changed_at is not null and (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 > 24
