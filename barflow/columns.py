"""Key columns and column groups shared by the bar tables."""

SYMBOL = ("symbol",)
BAR_KEY = ("symbol", "date")
PREDICTION_KEY = ("model_id", "symbol", "date")

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
BAR_VALUES = (*OHLCV, "adj_close")
LOOKAHEAD = ("next_day_return", "target")
LABELS = ("daily_return", *LOOKAHEAD)
LABELED_VALUES = (*OHLCV, *LABELS)
