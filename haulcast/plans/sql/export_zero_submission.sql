SELECT id, 0::DOUBLE AS predicted_weight FROM prediction_mapping
