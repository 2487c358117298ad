"""A small retail dataset in which nearly every row covers an edge case.

All names, addresses, phone numbers and malformed strings are synthetic.
"""

HUGE_ID = 2**61
# 101 characters, but 202 UTF-16 code units.
EMOJI_NAME = "🛒" * 101

TABLES = {
    "dominio": [
        (0, "categoria", None),
        (3, "categoria", " Ferragens "),
        (9, "categoria", "x" * 101),
        (1, "forma_pagamento", "Dinheiro"),
        (5, "forma_pagamento", "Boleto"),
        (1, "situacao_titulo", "Aberto"),
        (2, "situacao_titulo", "Quitado"),
        (4, "Categoria", "in none of the three lists"),
    ],
    # ID 4 is both an individual and a company, 5 is neither, and 6 is missing from `pessoa`.
    # ID 7 is a salesperson, 8 is a supplier, and 9 has no purchases.
    "pessoa": [(-5,), (0,), (1,), (2,), (4,), (5,), (7,), (8,), (9,), (HUGE_ID,)],
    "pessoa_fisica": [
        (-5, "Ana"),
        (0, None),
        (1, "Ana"),
        (4, "Dupla"),
        (6, "Solta"),
        (7, EMOJI_NAME),
        (9, ""),
    ],
    "pessoa_juridica": [
        (2, "Loja, Ltda"),
        (4, "Dupla S.A."),
        (8, "Fábrica"),
        (HUGE_ID, "Enorme"),
    ],
    "produto": [
        (-1, 3, 8, "Prego", 2, 1.25),
        (2, 77, 55, "Sem custo", 10, None),
        (3, None, None, None, None, 20000),
        (40, 9, 8, "Encalhado", 5, 6),
    ],
    "nota_fiscal": [
        # Customer 1 buys on days 0, 0, 90 and 181; customer 2 on days 0, 30 and 61.
        (10, "A-1", 5, "2024-01-01", 1, 7, 1),
        (11, "A-1", 99, "2024-01-01", 1, 7, 1),
        (12, "a-1", 0, "2024-03-31", 1, 1, 5),
        (13, "", -3, "2024-06-30", 1, 7, 5),
        (20, None, 10, "2022-12-16", 2, 7, 1),
        (21, "N" * 51, 20, "2023-01-15", 2, 7, 1),
        (22, "B-3", 40, "2023-02-15", 2, 6, 1),
        (23, "C-1", 40, "2023-02-01", HUGE_ID, 1, 1),
        (24, "D-1", None, "2025-10-03", -5, 7, 1),
        (25, "E-1", 7, "2025-12-01", 0, 9, 1),
        # Each of these invoices has a missing or invalid value in a field required for a sale.
        (30, "X-1", 1, "2024-05-05", 4, 7, 1),
        (31, "X-2", 1, "2024-05-05", None, None, None),
        (32, "X-3", 1, "2024-05-05", 1, 2, 1),
        (33, "X-4", 1, "2024-05-05", 1, 7, 3),
        (34, "X-5", 1, None, 1, 7, 1),
        (35, "X-6", 1, "2020-12-31", 6, 7, 1),
    ],
    "item_nota_fiscal": [
        (-7, 10, -1, 2.5, 2, 5),
        (0, 11, 2, 1, 10, 10),
        (1, 11, 2, 1, 10, 10),
        (2, 12, -1, 0, 2, 0),
        (3, 13, -1, -2.5, 2, -3),
        (4, 20, 3, 7891234567890, 1, 10),
        (5, 21, -1, 10, 2, 20),
        (6, 22, -1, 20, 2, 40),
        (7, 23, 2, 4, 10, 40),
        (8, 24, -1, 1, 2, 2),
        (9, 25, -1, 3.5, 2, 7),
        (50, 30, 999, 1, 1, 1),
        (51, 999, -1, 1, 1, 1),
        (52, 30, -1, 1, 1, 1),
        (53, 31, -1, 1, 1, 1),
        (54, 32, -1, 1, 1, 1),
        (55, 33, -1, 1, 1, 1),
        (56, 34, -1, 1, 1, 1),
        (57, 10, -1, None, 1, None),
        (58, 10, -1, None, 1, None),
        (HUGE_ID, 11, 2, 1, 10, 10),
        (HUGE_ID + 1, None, None, None, None, None),
    ],
    "parcela": [
        (1, 10, 1, 2, "2024-02-01"),
        (2, 10, 1, 2, "2024-02-01"),
        (3, 20, 1, 10, None),
        (4, 34, None, None, "2024-07-01"),
        (5, 30, 1, 1, "2024-06-05"),
        (6, 999, 1, 1, "2027-01-01"),
        (7, 25, 1, 7, "2026-01-15"),
    ],
    "conta_receber": [
        # Paid 30 days late, paid 31 days late, paid five days early, and unpaid.
        (1, 1, 2, 2.1, "2024-03-02", "2024-02-01", 5, 2),
        (2, 2, 2, 2.2, "2024-03-03", "2024-02-01", 88, 2),
        (3, 3, 10, 9.5, "2022-12-26", "2022-12-31", None, None),
        (4, 1, 2, 3, None, "2024-03-03", 5, 2),
        (5, 4, 1, 1, "2025-08-01", "2025-07-01", 1, 88),
        (6, 7, 7, 7, None, "2026-01-15", 5, 1),
        (7, 7, 7, 7, None, "2025-12-01", 5, 1),
        (8, 3, 4, 5, "2026-01-02", "2025-07-31", 5, 1),
        (20, None, 1, 1, None, "2024-01-01", 1, 1),
        (21, 6, 1, 1, None, "2024-01-01", 1, 1),
        (22, 5, None, 1, None, "2024-01-01", 1, 1),
        (23, 1, 1, 1, None, None, 1, 1),
        (24, 1, 1, None, "2025-09-01", "2024-01-01", 1, 1),
    ],
    "conta_pagar": [
        (
            1,
            "007",
            "2024-01-01",
            "2024-01-31",
            "2024-01-30",
            100,
            99,
            1,
            2,
            'say "hi", \\ and\r\nleave\n',
        ),
        (2, "007", "2024-01-01", "2024-01-31", None, 100, 101, 88, None, "NULL"),
        (3, None, None, "2024-01-31", None, 1, 1, None, 1, ""),
        (7, " d" * 51, "2024-02-01", "2024-02-29", "2024-03-02", 50, 55, 5, 2, None),
        (8, "", "2024-02-01", "2024-03-01", None, None, 1, 5, 1, "  padded  "),
        (9, "Z", "2024-02-01", "2024-03-01", None, 8, 8, 5, 1, EMOJI_NAME),
    ],
    "clientes": [
        # Customers 1 and 2 match on email, 2 and 3 on phone; 5 and 6 are near misses that must not match on either.
        (1, "Bia", " BIA@example.test ", "2020-01-01", "BR", None, None),
        (2, "Bia", "bia@example.test", None, "BR", "SP", "(00) 5550-0001"),
        (2, "Bia", "bia@example.test", None, "BR", "SP", "(00) 5550-0001"),
        (3, None, None, "2021-01-01", None, "RJ", "00 55500001"),
        (3, "Outra", "none", "2021-01-01", None, "RJ", "1234567"),
        (5, "Érica", "É@example.test", "2022-01-01", "BR", "MG", "1234567"),
        (6, "Érica", "é@example.test", "2022-01-01", "BR", "MG", "none"),
    ],
    "transacoes": [
        (1, 10, "2024-01-31 23:59:59.999999", 1, "food", "pix"),
        (1, 10, "2024-01-31 23:59:59.999999", 1, "food", "pix"),
        (1, 10, "2024-01-31 23:59:59.999998", 1, "food", "pix"),
        (2, -4, "2024-02-01 00:00:00", 2, "Food ", None),
        (3, None, "2024-02-01 00:00:00", 3, "", "cash"),
        (4, 8, "2024-02-02 00:00:00", 8, 'a,"b"', "cash"),
        (5, None, None, -8, "food", "cash"),
        (6, 3, "2024-02-02 00:00:00", None, "food", "cash"),
        (7, 3, "2024-02-02 00:00:00", 8, None, "cash"),
    ],
}
