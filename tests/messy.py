"""A small, deterministic warehouse with nulls, ties, duplicates, malformed text and skewed keys.

All names, patient details and corrupted values are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta

from slotcast.functions import bins, demographics
from slotcast.functions.dates import MONTH_NAMES
from slotcast.functions.outcomes import CANCELLED, CHARGED, FILLED, KNOWN_STATUSES, OPEN

PLACEHOLDER_PATIENT_ID = 1
SHARED_CLAIM_ID = 1
NUM_APPOINTMENTS = 5000

_NAN = float("nan")
_DAYS = [date.fromisoformat(day) for day in """
    2018-12-31 2019-01-01 2019-12-31 2020-01-01 2020-02-29 2020-12-31 2021-01-01 2021-02-26
    2021-04-14 2021-06-30 2021-08-01 2021-10-28 2021-12-31 2022-01-01 2022-01-14 2022-01-17
    2022-01-31 2022-02-28 2022-03-31 2022-04-29 2022-05-13 2022-05-15 2022-05-31 2022-06-01
    2022-06-17 2022-06-20 2022-06-30 2022-07-01 2022-07-05
    """.split()]
_TIMES = [
    f"{hour:02}:{minute:02} {meridiem}"
    for hour, meridiem in (
        (7, "AM"),
        (9, "AM"),
        (12, "PM"),
        (1, "PM"),
        (2, "PM"),
        (4, "PM"),
    )
    for minute in (0, 15, 59)
]
_EDGE_CASE_TIMES = [
    "9:15 AM",
    "09:15 am",
    "12:00 AM",
    "06:59 AM",
    "05:00 PM",
    "13:75 PM",
    "00:15 AM",
]
_UNPARSEABLE_TIMES = ["TBD", "", " 09:15 AM", "09:15 AM\n", "09:15AM", "٠٩:١٥ AM", None]
_EDGE_CASE_STATUSES = [
    "3 - Checked In",
    "4 - Charge Held",
    "X - CANCELLED",
    f"{OPEN} ",
    "",
    None,
]
_REASONS = [
    "PATIENT NO SHOW",
    "No Show No Call",
    "patient no show ",
    "",
    "予約 'x'\n" * 400,
    None,
]
_EDGE_CASE_ZIPS = [" 01001", "010011234", "-", "", None]
_SITES = [
    "Acme Care - North",
    "Acme Care - South",
    "Acme Care - North",
    "Acme Care - Acme Care - East",
    "Acme Care Annex",
    "Acme Care-Hilltown",
    "ACX COVID SATELLITE",
    "acx SATELLITE",
    "ACME CARE - West",
    "Acme Care - Remote",
    " Acme Care - North",
    "Elsewhere",
    None,
]
_LEVELS = {
    "month": MONTH_NAMES,
    "specialty": ["Internal Medicine"],
    "sex": ["F", "M"],
    "dayofweek": ["Mon", "Tue", "Wed", "Thu", "Fri"],
    "date_diff_category": bins.LEAD_TIME.labels,
    "age_category": bins.AGE.labels,
    "language": ["ENGLISH", "Other"],
    "ethnicity": [*demographics.ETHNICITIES.values(), "Hispanic or Latin American"],
    "race": [*demographics.RACE_CODES.values(), "Patient Declined", "Other"],
    "maritalstatus": ["Single", "PARTNER", "OTHER"],
    "smsoptin": ["Y", "N"],
    "previous_noshow": bins.NOSHOW_HISTORY.labels,
    "time_category": ["Middle of day"],
}


class _EdgeCaseRandom(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.1):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )


def generate_messy_warehouse(seed=1):
    """Generate records for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    appointments = [
        _make_appointment(rng, appointment_id)
        for appointment_id in range(1, NUM_APPOINTMENTS + 1)
    ]
    for duplicate in rng.sample(appointments, 60):
        duplicate.update(
            rng.choice(appointments[:5]), appointmentid=duplicate["appointmentid"]
        )
    return {
        "appointment": appointments,
        "appointment_feed": _with_duplicates(
            rng, [_make_change(rng, change_id) for change_id in range(700)]
        ),
        "appointmenttype": [
            {
                "appointmenttypeid": type_id,
                "appointmenttypename": name,
                "duration": 15 * type_id,
            }
            for type_id, name in enumerate(["Visit", "Visit", "visit", None], 1)
        ],
        "department": [_make_department(rng, *site) for site in enumerate(_SITES, 1)],
        "provider": _make_providers(),
        "patient": [_generate_patient(rng, patient_id) for patient_id in range(1, 301)],
        "claim_transaction": _with_duplicates(
            rng, [_generate_billing_line(rng) for _ in range(900)]
        ),
        "procedurecode": _generate_procedure_codes(),
        "zip_centroid": _generate_zip_centroids(),
        "risk_score": _with_duplicates(rng, _generate_scores(rng)),
        "model_weight": _weights(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _make_appointment(rng, appointment_id):
    day, start_time = rng.choice(_DAYS), rng.mostly(
        _TIMES, _EDGE_CASE_TIMES + _UNPARSEABLE_TIMES
    )
    provider_id = rng.mostly(range(1, 9), [9, 10, 11, 12, 99, None])
    if rng.random() < 0.3:
        day, start_time, provider_id = date(2021, 4, 14), "09:15 AM", 1
    typical_statuses = [CHARGED] * 8 + [CANCELLED] * 6 + [OPEN, FILLED, *KNOWN_STATUSES]
    status = rng.mostly(typical_statuses, _EDGE_CASE_STATUSES)

    def sample_timestamp(lead_days):
        time_of_day = rng.choice([time(0), time(9), time(23, 59, 59, 999999)])
        timestamp = datetime.combine(
            day - timedelta(rng.choice(lead_days)), time_of_day
        )
        return rng.mostly([timestamp], [None], 0.05)

    is_cancelled = status == CANCELLED or rng.random() < 0.05
    notice_days = [-2, -1, -1, -1, 0, 0, 1, 7, 8, 31]
    return {
        "appointmentid": appointment_id,
        "parentappointmentid": rng.mostly([appointment_id], [-5, None]),
        "appointmenttypeid": rng.mostly([1, 2, 3, 4], [9, None], 0.04),
        "departmentid": rng.mostly([1, 1, 2], [*range(3, 15), None], 0.25),
        "schedulingproviderid": provider_id,
        "patientid": rng.mostly(
            range(2, 305), [PLACEHOLDER_PATIENT_ID, PLACEHOLDER_PATIENT_ID, None], 0.35
        ),
        "claimid": rng.mostly(range(2, 500), [SHARED_CLAIM_ID, None], 0.6),
        "appointmentdate": rng.mostly([day], [None], 0.02),
        "appointmentstarttime": start_time,
        "appointmentstatus": status,
        "appointmentcreateddatetime": sample_timestamp(
            [-1, 0, 1, 3, 4, 7, 30, 130, 131, 364, 649, 650]
        ),
        "appointmentscheduleddatetime": (
            None if status == OPEN else sample_timestamp([0, 1, 14, 90, 91])
        ),
        "appointmentcancelleddatetime": (
            sample_timestamp(notice_days) if is_cancelled else None
        ),
        "appointmentcancelreason": rng.choice(_REASONS) if is_cancelled else None,
        "frozenyn": rng.mostly(["N", None], ["Y", "n"], 0.05),
        "appointmentfrozenreason": rng.mostly([None], ["", "Held"]),
    }


def _make_change(rng, change_id):
    appointment_id = rng.mostly(
        range(NUM_APPOINTMENTS - 200, NUM_APPOINTMENTS + 100), [7], 0.3
    )
    deleted_flag = rng.mostly(["N", None], ["Y", "Y", "y"], 0.2)
    row = _make_appointment(rng, appointment_id)
    row["appointmentstatus"] = rng.mostly([row["appointmentstatus"]], [FILLED], 0.3)
    return {
        "changeid": change_id,
        "changeddatetime": datetime(2022, 7, rng.randint(1, 4)),
        "deletedyn": deleted_flag,
        **(
            {"appointmentid": appointment_id}
            if deleted_flag == "Y" and change_id % 2
            else row
        ),
    }


def _make_department(rng, department_id, name):
    coords = (-100 + department_id / 20, 40.0)
    if department_id > 2:
        coords = rng.choice([coords, (0.0, 0.0), (None, 40.0), (_NAN, 40.0)])
    return dict(
        departmentid=department_id,
        departmentname=name,
        longitude=coords[0],
        latitude=coords[1],
    )


def _make_providers():
    internal_medicine = "Internal Medicine"
    providers = [
        ("Walkin", internal_medicine, "Person"),
        ("O'Ñandú", internal_medicine, "Person"),
        ("Shared", internal_medicine, "Person"),
        ("Shared", "Cardiology", "Person"),
        ("Birch", internal_medicine, "Person"),
        ("Cedar", internal_medicine, "Person"),
        ("Dale", "Cardiology", "Person"),
        ("Elm", None, "Person"),
        ("Fern", "internal medicine", "Person"),
        ("Contestant", internal_medicine, "Person"),
        ("Room", internal_medicine, "Resource"),
        (None, internal_medicine, "Person"),
    ]
    return [
        {
            "providerid": provider_id,
            "schedulingname": name,
            "providerfirstname": None if provider_id == 2 else "Alex",
            "providerlastname": name,
            "specialty": specialty,
            "entitytype": entity_type,
        }
        for provider_id, (name, specialty, entity_type) in enumerate(providers, 1)
    ]


def _generate_patient(rng, patient_id):
    if patient_id == PLACEHOLDER_PATIENT_ID:
        return {"patientid": patient_id}
    birth_date = date(rng.randint(1930, 2021), 12, 31)
    return {
        "patientid": patient_id,
        "enterpriseid": patient_id,
        "dob": rng.mostly(
            [birth_date], [date(1900, 1, 1), date(2090, 1, 1), None], 0.05
        ),
        "sex": rng.mostly(["F", "M"], ["U", "", None], 0.06),
        "zip": rng.mostly([f"0100{patient_id % 9}", "01000-1234"], _EDGE_CASE_ZIPS),
        "language": rng.choice(["English", "English", "english", "中文", None]),
        "ethnicity": rng.choice(
            [*demographics.ETHNICITIES, "Hispanic or Latino", None]
        ),
        "cdcracecode": rng.choice([*demographics.RACE_CODES, "2131-1", None, None]),
        "race": rng.choice(["Patient Declined", "White", None]),
        "donotcallyn": rng.choice(["Y", "N", None]),
        "maritalstatus": rng.choice([*demographics.MARITAL_STATUSES, "Married", None]),
        "unconfirmedyearlyincome": rng.choice([1000.0, _NAN, None]),
        "smsoptindate": rng.choice([date(2020, 6, 1), None]),
        "patientstatus": rng.mostly(["a"], ["d", "i", "I", "p", None]),
        "testpatientyn": rng.mostly(["N"], ["Y", "n", None], 0.05),
    }


def _generate_billing_line(rng):
    return {
        "claimid": rng.mostly(
            range(2, 550), [SHARED_CLAIM_ID, SHARED_CLAIM_ID, None], 0.3
        ),
        "procedurecode": rng.mostly(
            [f"C{n}" for n in range(7)], ["c0", "C99", "", None]
        ),
    }


def _generate_procedure_codes():
    descriptions = [
        "OFFICE/OUTPATIENT LEVEL 1",
        "Office/outpatient level 5",
        "OFFICE/OUTPATIENT LEVEL 6",
        "OFFICE/OUTPATIENT LEVEL 3\n",
        " OFFICE/OUTPATIENT LEVEL 2",
        "LAB LEVEL 4",
        None,
    ]
    return [
        {
            "procedurecode": f"C{index}",
            "procedurecodedescription": description,
            "procedurecodegroup": "G",
        }
        for index, description in enumerate(descriptions)
    ]


def _generate_zip_centroids():
    centroids = [
        (-99.95, 40.0),
        (-99.95, 40.01),
        (-100.0, 40.2),
        (-100.5, 40.3),
        (-101.0, 41.0),
        (80.1, -40.05),
        (None, 40.0),
        (-190.0, 40.0),
    ]
    return [
        dict(zipcode=f"0100{n}", lng=lng, lat=lat)
        for n, (lng, lat) in enumerate(centroids)
    ]


def _generate_scores(rng):
    samplers = {
        "legacy_weighted": lambda: rng.randint(0, 20) / 20,
        "legacy_resampled": lambda: rng.mostly(
            [rng.random()], [0.3 + rng.random() / 1e6], 0.4
        ),
        "trial": lambda: 0.1,
    }
    return [
        {
            "appointmentid": appointment_id,
            "modelname": model,
            "probability": rng.mostly([sample_score()], [-1.0, 1.5, _NAN, None], 0.05),
            "scoreddatetime": datetime.combine(rng.choice(_DAYS), time(23, 30)),
        }
        for model, sample_score in samplers.items()
        for appointment_id in range(
            1, 12 if model == "trial" else NUM_APPOINTMENTS + 20
        )
    ]


def _weights(rng):
    terms = [
        (feature, level) for feature, levels in _LEVELS.items() for level in levels
    ]
    terms_by_model = {
        "weighted": terms,
        "resampled": [("intercept", "1"), *terms],
        "partial": terms[:5],
    }
    return [
        dict(
            modelname=model,
            feature=feature,
            featurelevel=level,
            coefficient=rng.gauss(0, 0.6),
        )
        for model, model_terms in terms_by_model.items()
        for feature, level in model_terms
    ]
