"""Card accounts replaced by tokens, so that transactions can be given to outside analysts."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from forecourt.operators.lines import PAY_ARRAY

ACCOUNTS = f"{PAY_ARRAY}.trpCardInfo.trpcAccount"


def with_accounts(account_at) -> Column:
    """``trans`` with each payment line's card account set to ``account_at(position)``."""
    lines = F.transform(F.col(PAY_ARRAY), lambda line, i: line.withField("trpCardInfo.trpcAccount", account_at(i)))
    return F.col("trans").withField("trPaylines.trPayline", lines)


def pseudonymise(txns: DataFrame, secret: bytes) -> DataFrame:
    """``txns`` with every card account replaced by its HMAC-SHA256 under ``secret``.

    Equal accounts get equal tokens wherever the same secret is used. Card
    numbers are few enough to try them all, so a plain hash would not hide
    them. The secret travels inside the Python function: as a literal of a SQL
    expression it would show up in query plans and event logs.
    """

    @pandas_udf("array<string>")
    def tokens(accounts: pd.Series) -> pd.Series:
        def token(account: str | None) -> str | None:
            return None if account is None else hmac.new(secret, account.encode(), hashlib.sha256).hexdigest()

        return accounts.map(lambda row: None if row is None else [token(a) for a in row])

    hidden = txns.withColumn("_tokens", tokens(F.col(ACCOUNTS)))
    return hidden.withColumn("trans", with_accounts(lambda i: F.get("_tokens", i))).drop("_tokens")
