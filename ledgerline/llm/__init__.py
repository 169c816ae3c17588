"""Operators that prepare text corpora for training language models."""

import sys

from ledgerline.session import ship_by_value

ship_by_value(sys.modules[__name__])
