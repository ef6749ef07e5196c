"""The fourteen event types and the layout of the detail table each loads into.

A layout is the ordered column list of a table; the body of an event carries
fields with exactly these names (odd spellings included). Money is
DECIMAL(18,2), rates DECIMAL(18,6), counters INT; every other column,
identifiers, codes, dates and times included, is kept as text.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Event type -> detail-table layout, in the tables' column order.
LAYOUTS: dict[str, str] = {
    "contract": """
        uid, contract_no, apply_no, artificial_no, occur_date, loan_cust_no, cust_name, buss_type,
        occur_type, is_credit_cyc, curr_type, buss_amt DECIMAL(18,2), loan_pert DECIMAL(18,6),
        term_year INT, term_mth INT, term_day INT, base_rate_type, base_rate DECIMAL(18,6), float_type,
        rate_float DECIMAL(18,6), rate DECIMAL(18,6), pay_times INT, pay_type, direction, loan_use,
        pay_source, putout_date, matu_date, vouch_type, apply_type, extend_times INT,
        actu_out_amt DECIMAL(18,2), bal DECIMAL(18,2), norm_bal DECIMAL(18,2), dlay_bal DECIMAL(18,2),
        dull_bal DECIMAL(18,2), owed_int_in DECIMAL(18,2), owed_int_out DECIMAL(18,2),
        fine_pr_int DECIMAL(18,2), fine_intr_int DECIMAL(18,2), dlay_days INT, five_class, class_date,
        mge_org, mgr_no, operate_org, operator, operate_date, reg_org, register, reg_date, inte_settle_type,
        is_bad, frz_amt DECIMAL(18,2), con_crl_type, shift_type, due_intr_days INT, reson_type,
        shift_bal DECIMAL(18,2), is_vc_vouch, loan_use_add, finsh_type, finsh_date, sts_flag, src_dt, etl_dt
    """,
    "djk": """
        uid, card_no, tran_type, tran_type_desc, tran_amt DECIMAL(18,2), tran_amt_sign, mer_type, mer_code,
        rev_ind, tran_desc, tran_date, val_date, pur_date, tran_time, acct_no, etl_dt
    """,
    "dsf": """
        tran_date, tran_log_no, tran_code, channel_flg, tran_org, tran_teller_no, dc_flag,
        tran_amt DECIMAL(18,2), send_bank, payer_open_bank, payer_acct_no, payer_name, payee_open_bank,
        payee_acct_no, payee_name, tran_sts, busi_type, busi_sub_type, etl_dt, uid
    """,
    "duebill": """
        uid, acct_no, receipt_no, contract_no, subject_no, cust_no, loan_cust_no, cust_name, buss_type,
        curr_type, buss_amt DECIMAL(18,2), putout_date, matu_date, actu_matu_date, buss_rate DECIMAL(18,6),
        actu_buss_rate DECIMAL(18,6), intr_type, intr_cyc, pay_times INT, pay_cyc, extend_times INT,
        bal DECIMAL(18,2), norm_bal DECIMAL(18,2), dlay_amt DECIMAL(18,2), dull_amt DECIMAL(18,2),
        bad_debt_amt DECIMAL(18,2), owed_int_in DECIMAL(18,2), owed_int_out DECIMAL(18,2),
        fine_pr_int DECIMAL(18,2), fine_intr_int DECIMAL(18,2), dlay_days INT, pay_acct, putout_acct,
        pay_back_acct, due_intr_days INT, operate_org, operator, reg_org, register, occur_date, loan_use,
        pay_type, pay_freq, vouch_type, mgr_no, mge_org, loan_channel, ten_class, src_dt, etl_dt
    """,
    "etc": """
        uid, etc_acct, card_no, car_no, cust_name, tran_date, tran_time, tran_amt_fen DECIMAL(18,2),
        real_amt DECIMAL(18,2), conces_amt DECIMAL(18,2), tran_place, mob_phone, etl_dt
    """,
    "grwy": """
        uid, mch_channel, login_type, ebank_cust_no, tran_date, tran_time, tran_code, tran_sts, return_code,
        return_msg, sys_type, payer_acct_no, payer_acct_name, payee_acct_no, payee_acct_name,
        tran_amt DECIMAL(18,2), etl_dt
    """,
    "gzdf": """
        belong_org, ent_acct, ent_name, eng_cert_no, acct_no, cust_name, uid, tran_date,
        tran_amt DECIMAL(18,2), tran_log_no, is_secu_card, trna_channel, batch_no, etl_dt
    """,
    "huanb": """
        tran_flag, uid, cust_name, acct_no, tran_date, tran_time, tran_amt DECIMAL(18,2), bal DECIMAL(18,2),
        tran_code, dr_cr_code, pay_term INT, tran_teller_no, pprd_rfn_amt DECIMAL(18,2),
        pprd_amotz_intr DECIMAL(18,2), tran_log_no, tran_type, dscrp_code, remark, etl_dt
    """,
    "huanx": """
        tran_flag, uid, cust_name, acct_no, tran_date, tran_time, tran_amt DECIMAL(18,2),
        cac_intc_pr DECIMAL(18,2), tran_code, dr_cr_code, pay_term INT, tran_teller_no, intc_strt_date,
        intc_end_date, intr DECIMAL(18,6), tran_log_no, tran_type, dscrp_code, etl_dt
    """,
    "sa": """
        uid, card_no, cust_name, acct_no, det_n, curr_type, tran_teller_no, cr_amt DECIMAL(18,2),
        bal DECIMAL(18,2), tran_amt DECIMAL(18,2), tran_card_no, tran_type, tran_log_no,
        dr_amt DECIMAL(18,2), open_org, dscrp_code, remark, tran_time, tran_date, sys_date, tran_code,
        remark_1, oppo_cust_name, agt_cert_type, agt_cert_no, agt_cust_name, channel_flag, oppo_acct_no,
        oppo_bank_no, src_dt, etl_dt
    """,
    "sbyb": """
        uid, cust_name, tran_date, tran_sts, tran_org, tran_teller_no, tran_amt_fen DECIMAL(18,2),
        tran_type, return_msg, etl_dt
    """,
    "sdrq": """
        hosehld_no, acct_no, cust_name, tran_type, tran_date, tran_amt_fen DECIMAL(18,2), channel_flg,
        tran_org, tran_teller_no, tran_log_no, batch_no, tran_sts, return_msg, etl_dt, uid
    """,
    "shop": """
        tran_channel, order_code, shop_code, shop_name, hlw_tran_type, tran_date, tran_time,
        tran_amt DECIMAL(18,2), current_status, score_num DECIMAL(18,2), pay_channel, uid, legal_name,
        etl_dt
    """,
    "sjyh": """
        uid, mch_channel, login_type, ebank_cust_no, tran_date, tran_time, tran_code, tran_sts, return_code,
        return_msg, sys_type, payer_acct_no, payer_acct_name, payee_acct_no, payee_acct_name,
        tran_amt DECIMAL(18,2), etl_dt
    """,
}

EVENT_TYPES: tuple[str, ...] = tuple(LAYOUTS)

_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
    "DECIMAL(18,6)": T.DecimalType(18, 6),
}


def _parse_layout(text: str) -> T.StructType:
    fields = []
    for item in re.split(r",(?![^()]*\))", text.replace("\n", " ")):
        parts = item.split()
        if not parts:
            continue
        name = parts[0]
        dtype = _TYPES[parts[1] if len(parts) > 1 else "STRING"]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {t: _parse_layout(text) for t, text in LAYOUTS.items()}


def table_name(event_type: str) -> str:
    """Detail table of an event type, e.g. ``djk`` -> ``dm_v_tr_djk_mx``."""
    return f"dm_v_tr_{event_type}_mx"


TABLES: dict[str, str] = {t: table_name(t) for t in EVENT_TYPES}


def schema(event_type: str) -> T.StructType:
    if event_type not in SCHEMAS:
        raise KeyError(f"unknown event type {event_type!r}; known: {', '.join(EVENT_TYPES)}")
    return SCHEMAS[event_type]
