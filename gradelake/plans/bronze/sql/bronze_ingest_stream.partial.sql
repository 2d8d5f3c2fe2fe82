SELECT * FROM {{ broker_messages }}
