"""A small hand-made subscription business (five accounts) with known report
outputs. The people, companies and amounts are invented for the tests."""

ACCOUNTS = """account_id,account_name,industry,country,signup_date,referral_source,plan_tier,seats,is_trial,churn_flag
A1,Alder,FinTech,US,2024-06-10,organic,Basic,5,false,false
A2,Birch,DevTools,UK,2024-06-20,partner,Pro,5,false,true
A3,Cedar,FinTech,US,2024-10-05,organic,Pro,5,false,false
A4,Dogwood,EdTech,DE,2024-11-15,partner,Basic,5,true,true
A5,Elm,DevTools,US,2024-12-01,organic,Basic,5,false,false
"""

SUBSCRIPTIONS = """subscription_id,account_id,start_date,end_date,plan_tier,seats,mrr_amount,arr_amount,is_trial,upgrade_flag,downgrade_flag,churn_flag,billing_frequency,auto_renew_flag
S1,A1,2024-06-10,,Basic,5,100.00,1200.00,false,false,false,false,monthly,true
S2,A1,2024-12-05,,Enterprise,5,1000.00,12000.00,false,true,false,false,annual,true
S3,A1,2024-07-01,,Basic,5,100.00,1200.00,false,false,false,false,monthly,true
S4,A2,2024-07-15,2024-12-31,Pro,5,300.00,3600.00,false,false,false,true,monthly,false
S5,A3,2024-10-05,2024-12-10,Pro,5,400.00,4800.00,false,false,false,true,monthly,false
S6,A3,2024-12-10,,Pro,5,150.00,1800.00,false,false,true,false,monthly,true
S7,A4,2024-11-15,,Basic,5,0.00,0.00,false,false,false,false,monthly,true
S8,A5,2024-12-31,,Basic,5,50.00,600.00,false,true,true,false,monthly,true
S9,A5,2025-02-01,,Pro,5,500.00,6000.00,false,false,false,false,annual,true
S10,A5,2024-12-01,,Basic,5,20.00,240.00,true,false,false,false,monthly,false
"""

FEATURE_USAGE = """usage_id,subscription_id,usage_date,feature_name,usage_count,usage_duration_secs,error_count,is_beta_feature
U1,S1,2024-10-02,f1,25,600,0,false
U2,S2,2024-12-20,f2,70,300,2,true
U3,S5,2024-10-01,f1,30,100,0,false
U4,S6,2024-12-15,f1,5,45,12,true
U5,S10,2024-12-03,f2,10,60,0,false
U6,S8,2025-01-03,f1,45,90,0,false
U7,S3,2024-11-11,f3,20,10,0,false
"""

SUPPORT_TICKETS = """ticket_id,account_id,submitted_at,closed_at,resolution_time_hours,priority,first_response_time_minutes,satisfaction_score,escalation_flag
T1,A1,2024-10-02 00:00:00,2024-10-02 04:00:00,4.00,urgent,10,5,false
T2,A1,2024-12-01 09:00:00,,,urgent,,,false
T3,A3,2024-12-02 09:00:00,2024-12-02 13:30:00,4.50,urgent,23,1,true
T4,A2,2024-09-01 09:00:00,2024-09-01 09:06:00,0.10,low,5,4,false
T5,A2,2024-09-02 09:00:00,2024-09-02 13:36:00,4.60,low,30,,false
T6,A2,2024-12-20 09:00:00,2024-12-20 18:00:00,9.00,high,60,2,true
T7,A4,2024-11-20 00:00:00,2024-11-24 00:00:00,96.00,other,90,3,false
"""

CHURN_EVENTS = '''churn_event_id,account_id,churn_date,reason_code,refund_amount_usd,preceding_upgrade_flag,preceding_downgrade_flag,is_reactivation,feedback_text
C1,A2,2024-12-31,features,30.00,true,false,false,"no export, no API"
C2,A3,2024-12-10,pricing,0.00,false,true,false,
C3,A3,2025-01-15,features,10.00,false,false,true,
C4,A4,2024-12-01,support,0.00,false,false,false,
C5,A5,2024-12-15,support,0.00,false,false,false,
'''

INPUTS = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
}

EXPECTED = {
    "kpi_snapshot": """1400.00,16800.00,3,466.67,100.00,150.00""",
    "cohort_retention": """2024-06-01,2,50.0,100.0,100.0,100.0,100.0
2024-10-01,1,100.0,100.0,100.0,NULL,NULL
2024-12-01,1,100.0,NULL,NULL,NULL,NULL""",
    "revenue_by_segment": """FinTech,Enterprise,1,1000.00,1000.00,12000.00
FinTech,Basic,1,200.00,200.00,2400.00
FinTech,Pro,1,150.00,150.00,1800.00
DevTools,Basic,1,50.00,50.00,600.00""",
    "account_health_scores": """A3,Pro,150.00,5.00,20.00,0.00,0.00,8.00
A5,Basic,50.00,55.00,60.00,100.00,100.00,70.00
A1,Basic,100.00,100.00,80.00,93.33,100.00,93.00
A1,Enterprise,1000.00,100.00,80.00,93.33,100.00,93.00""",
    "feature_adoption": """f1,Basic,2,70,345.0,0.00,0,1
f2,Enterprise,1,70,300.0,2.00,1,1
f1,Pro,2,35,72.5,6.00,1,3
f3,Basic,1,20,10.0,0.00,0,4""",
    "support_sla": """urgent,3,4.3,4.3,17,3.00,33.3,1,33.3,1
high,1,9.0,9.0,60,2.00,100.0,1,100.0,0
low,2,2.4,2.4,18,3.50,0.0,0,0.0,0
other,1,96.0,96.0,90,3.00,0.0,0,0.0,0""",
    "plan_movement_funnel": """Basic,DevTools,2024-12-01,1,1,0,50.00,50.00
Enterprise,FinTech,2024-12-01,1,0,1,1000.00,0.00
Pro,FinTech,2024-12-01,0,1,-1,0.00,150.00""",
    "churn_deep_dive": """Basic,support,2,2,0.00,0,0,0,0.0
Pro,features,2,2,20.00,0,1,1,50.0
Pro,pricing,1,1,0.00,1,0,0,0.0""",
}

EXPECTED_FIGURES = {
    "account_mrr": "A1,1200.00,3 A3,150.00,1 A5,50.00,1",
    "active_mrr_by_industry": "FinTech,1350.00,2 DevTools,50.00,1",
    "arr_by_referral_source": "organic,3,16800.00,5600.00",
    "mrr_concentration_by_tier": "Basic,250.00,17.9 Enterprise,1000.00,71.4 Pro,150.00,10.7",
    "plan_movements": "S2,A1,Enterprise,FinTech,2024-12-01,1000.00,True,False "
                      "S6,A3,Pro,FinTech,2024-12-01,150.00,False,True S8,A5,Basic,DevTools,2024-12-01,50.00,True,True",
    "top_features": "1,f1,105 2,f2,70 3,f3,20",
    "sla_breach_by_priority": "urgent,3,1,33.3 high,1,1,100.0 low,2,0,0.0 other,1,0,0.0",
    "support_kpis": "7,19.7,28.6,1",
    "churn_reason_share": "features,2,40.0 pricing,1,20.0 support,2,40.0",
    "churn_by_quarter_reason": "2024-10-01,features,1 2024-10-01,pricing,1 2024-10-01,support,2 2025-01-01,features,1",
    "churn_preceding_plan_change": "upgrade_only,1,20.0 downgrade_only,1,20.0 neither,3,60.0",
    "reactivation_rate": "5,1,20.0",
    "accounts_by_tier": "Basic,3 Pro,2",
    "table_row_counts": "accounts,5 subscriptions,10 feature_usage,7 support_tickets,7 churn_events,5",
}

# (month, new, expansion, contraction, churned, net) for the months that move;
# every other month of 2023-01..2024-12 is all zeros.
WATERFALL_MOVES = {
    "2024-06-01": ("100.00", "0.00", "0.00", "0.00", "100.00"),
    "2024-07-01": ("300.00", "100.00", "0.00", "0.00", "400.00"),
    "2024-10-01": ("400.00", "0.00", "0.00", "0.00", "400.00"),
    "2024-12-01": ("50.00", "1000.00", "250.00", "300.00", "500.00"),
}

# Register rows without the internal account_id column.
REGISTER = """Cedar,Pro,8.00,High Risk,150.00,4000.00,features
Elm,Basic,70.00,Medium Risk,50.00,800.00,support
Alder,Enterprise,93.00,Healthy,1200.00,96000.00,NULL"""
