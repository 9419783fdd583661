-- The twenty accounts with the most raw records.
with counts as (
    select account_id, count(*) as n_records from subscription_records
    where account_id is not null group by account_id
)
select (row_number() over (order by n_records desc, account_id))::integer as rank_no, account_id, n_records,
       n_records / (select count(*) from subscription_records)::double as share
from counts
order by n_records desc, account_id
limit 20
