SELECT *,
       (100 * loss_amount / sum(loss_amount) OVER ())::DECIMAL(28,9)::DECIMAL(24,2)
           AS share_of_all_losses_percent,
       (100 * sum(loss_amount) OVER so_far / sum(loss_amount) OVER ())::DECIMAL(28,9)::DECIMAL(24,2)
           AS cumulative_loss_share_percent
FROM (
    SELECT state, negative_profit_lines AS loss_lines, orders_with_loss_lines AS orders_with_loss,
           -profit_on_loss_lines AS loss_amount
    FROM $loss_lines_by_state
)
WINDOW so_far AS (ORDER BY loss_amount DESC, state)
