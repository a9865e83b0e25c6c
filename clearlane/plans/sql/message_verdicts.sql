SELECT message_id, valid, street, lat, lon, severity FROM ($decoded_messages)
