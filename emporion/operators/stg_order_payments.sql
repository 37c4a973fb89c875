SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined'
