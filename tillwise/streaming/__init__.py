"""Result tables maintained incrementally by Structured Streaming.

Orders can arrive months late and must still be counted, so no job uses a watermark. State that is
as small as the result, such as totals per day and site, lives in Spark's state store. State that
grows with the input, such as every order seen so far, lives in a partitioned table next to the
result. Each micro-batch appends to that table and processes only the rows that match its keys.
"""
