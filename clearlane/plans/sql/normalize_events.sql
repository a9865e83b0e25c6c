SELECT message_id AS event_id, arrived_at, sent_at, street, lat, lon, severity FROM ($decoded_messages) WHERE valid
