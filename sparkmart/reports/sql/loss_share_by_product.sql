SELECT dense_rank() OVER (ORDER BY loss_amount DESC) AS loss_rank, *,
       (100 * loss_amount / sum(loss_amount) OVER ())::DECIMAL(28,9)::DECIMAL(24,2)
           AS share_of_all_losses_percent,
       (100 * sum(loss_amount) OVER so_far / sum(loss_amount) OVER ())::DECIMAL(28,9)::DECIMAL(24,2)
           AS cumulative_loss_share_percent
FROM (
    SELECT dim_product.*, count(*) AS loss_lines, -sum(profit) AS loss_amount
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE profit < 0
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY loss_amount DESC, product_key)
ORDER BY loss_rank, product_key LIMIT 20
