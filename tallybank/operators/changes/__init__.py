"""Business rules for applying journal commands to the bank's tables.

The result always matches serial execution in ``seq`` order, where each command sees the effects of
earlier accepted commands. A rejected command changes nothing and never aborts the batch.
"""
