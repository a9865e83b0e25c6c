SELECT message_id, payload FROM traffic_messages
