"""Remaining useful life (RUL) models trained on telemetry: random forests and LSTM sequence regressors."""
