"""The cash-machine model: withdrawals with the weather at the time.

Four dimensions (location, atm, card_type, date) and one transaction fact,
built from the 34-column feed by :mod:`starmart.plans.star`.
"""
