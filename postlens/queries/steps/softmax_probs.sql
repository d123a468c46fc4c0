FROM custom_model_inference
