"""Match outcome (loss/draw/win) classification: examples, training, scoring and forecasts."""
