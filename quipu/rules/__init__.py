"""Retail business rules: document signs, price conditions, location
re-attribution, wholesale split, returns, currency and cost repair.

Codes and cutover dates live in :mod:`quipu.rules.config`; the operators take
them as arguments so one implementation serves every country.
"""
