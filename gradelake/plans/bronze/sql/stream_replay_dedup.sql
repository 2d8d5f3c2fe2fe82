SELECT DISTINCT * FROM {{ broker_messages }}
