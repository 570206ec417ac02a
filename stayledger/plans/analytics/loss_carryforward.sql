WITH RECURSIVE months AS MATERIALIZED (
    SELECT owner_name, month, coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS total_net,
           row_number() OVER (PARTITION BY owner_name ORDER BY month) AS step
    FROM {{monthly_close}}
    WHERE owner_name IS NOT NULL
    GROUP BY owner_name, month
), ledger AS (
    SELECT *, 0::DECIMAL(28, 2) AS opening_debt FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, greatest(l.opening_debt - l.total_net, 0)::DECIMAL(28, 2)
    FROM ledger l JOIN months m ON m.owner_name = l.owner_name AND m.step = l.step + 1
)
SELECT owner_name, month, total_net, opening_debt, greatest(total_net - opening_debt, 0)::DECIMAL(28, 2) AS payout,
       greatest(opening_debt - total_net, 0)::DECIMAL(28, 2) AS closing_debt
FROM ledger
