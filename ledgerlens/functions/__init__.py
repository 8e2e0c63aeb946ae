"""Column rules shared by every job. Each returns a built-in Spark ``Column`` expression,
so they stay inside whole-stage code generation."""

from .amounts import (AMOUNT_TYPE, ledger_amount, ledger_amount_parsed, loader_amount, loader_charset_ok,
                      workbook_text_amount)
from .claims import CLAIM_WORDS, EXPENSE_WORD, is_claims_line
from .dates import registry_date
from .ids import cnpj_digits_valid, cnpj_is_valid, digits_only
from .periods import is_data_file, path_quarter, path_year, period_index, period_label, quarter_start
from .text import blank_as_null, clean_state, clean_text, empty_as_null, loader_text, strip_spaces, strip_ws

__all__ = [
    "AMOUNT_TYPE", "ledger_amount", "ledger_amount_parsed", "loader_amount", "loader_charset_ok",
    "workbook_text_amount", "CLAIM_WORDS", "EXPENSE_WORD", "is_claims_line", "registry_date",
    "cnpj_digits_valid", "cnpj_is_valid", "digits_only", "is_data_file", "path_quarter",
    "path_year", "period_index", "period_label", "quarter_start", "blank_as_null", "clean_state", "clean_text",
    "empty_as_null", "loader_text", "strip_spaces", "strip_ws",
]
