"""Default parameters of the analysis: indicator periods, look-back, split, forest and horizons."""

import datetime as _dt

# Moving-average windows, in rows.
MA_SHORT = 5
MA_LONG = 20
# Spans of the recursive exponential averages behind MACD and its signal line.
EMA_FAST = 12
EMA_SLOW = 26
EMA_SIGNAL = 9
# RSI window, in rows.
RSI_PERIOD = 14
# RSI guide lines.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Look-back of the sample builder's default; the request form's preset
# is 365, and its accepted range is 30 to 1825.
LOOK_BACK = 60
FORM_LOOK_BACK = 365
LOOK_BACK_MIN = 30
LOOK_BACK_MAX = 1825
# Console entry point's fixed look-back.
CONSOLE_LOOK_BACK = 365

# Look-backs compared when one is to be chosen: the form's least, the sample builder's default and the form's preset.
LOOK_BACK_CANDIDATES = (LOOK_BACK_MIN, LOOK_BACK, FORM_LOOK_BACK)

# Share of samples used for training, taken from the start of the series.
TRAIN_FRACTION = 0.8

# Forest settings: number of trees and random seed.
TREES = 100
SEED = 42

# Forecast horizons, in steps: tomorrow, a week, a month and a year.
HORIZONS = (1, 7, 30, 365)
HORIZON_NAMES = ("tomorrow", "week", "month", "year")
YEAR_STEPS = 365

# First date of the history the daily feed is asked for.
HISTORY_START = _dt.date(2014, 1, 1)

# Run clock used by the registered jobs so that their output repeats.
DEFAULT_RUN_TS = _dt.datetime(2027, 1, 1, 0, 0, 0)

# Screen width of the crossover screen and of tail_dates, in bars.
SCREEN_BARS = 5
