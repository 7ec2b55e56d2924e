"""Geometry column operators over WKB ``binary`` columns."""

from polymask.functions.geometry import *
