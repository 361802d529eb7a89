"""Synthetic card portfolio for the report window 2023-03-01 to 2024-02-29, small enough to verify by hand."""

PROPOSALS = """
    1,MLB,1,2023-03-01 00:00:00    # first instant of the window
    1,MLB,5,2023-03-20 10:00:00    # second proposal in the first month
    1,MLB,1,2023-04-02 09:00:00    # repeat
    1,MLM,2,2023-04-05 09:00:00    # new on another site
    2,MLB,1,2019-12-31 23:59:59    # before the history starts
    2,MLB,1,2023-03-10 12:00:00    # so this is first
    3,MLB,1,2023-02-28 23:59:59    # before the window
    3,MLB,1,2023-03-11 12:00:00    # so this is a repeat
    ,MLB,1,2023-03-12 12:00:00     # a repeat proposal, yet a new customer
    4,,1,2023-03-13 12:00:00       # no site
    5,MLA,10,2024-02-29 23:59:59   # last second of the window; unknown product
    6,MLA,8,2024-03-01 00:00:00    # after the window
    7,XXX,,2023-04-07 12:00:00     # unknown site; no product
"""

ACCOUNTS = """
    100,MLB,1,2023-03-01 15:00:00  # buys on both edges of its 30 days
    101,MLB,1,2023-03-15 00:00:00  # spends nothing
    102,MLM,1,2023-03-05 00:00:00  # no new customers on its site
    103,MLA,8,2024-02-29 12:00:00  # spends after the window
    104,MLA,10,2024-02-10 00:00:00 # repeated
    104,MLA,10,2024-02-10 00:00:00
    105,,1,2023-03-20 00:00:00     # no site
    106,MLB,1,2023-02-28 23:59:59  # before the window
"""

PURCHASES = """
    100,MLB,virtual,purchase,approved,80,2023-02-28 23:59:59          # day -1
    100,MLB,virtual,purchase,approved,10,2023-03-01 08:00:00          # day 0, before the issue time
    100,MLB,contactless,purchase,approved,20.005,2023-03-31 23:59:59  # day 30; half a cent
    100,MLB,virtual,purchase,approved,40.50,2023-04-01 00:00:00       # day 31
    100,MLB,virtual,refund,approved,160,2023-03-05 00:00:00
    101,MLB,virtual,purchase,rejected,320,2023-03-16 00:00:00
    102,MLB,virtual,purchase,approved,100,2023-03-06 00:00:00         # not the account's site
    102,MLM,other,purchase,approved,,2023-03-07 00:00:00              # no amount
    103,MLA,virtual,purchase,approved,50,2024-03-30 12:00:00          # even after the run date
    104,MLA,contactless,purchase,approved,7,2024-02-11 00:00:00       # doubled in early spend
    999,MLM,virtual,purchase,approved,-2.50,2023-04-09 00:00:00       # no account; negative half
"""

TABLES = {"proposals": PROPOSALS, "accounts": ACCOUNTS, "purchases": PURCHASES}
